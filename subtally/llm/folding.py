"""Text normalization that maps obfuscated spellings of a word to one canonical form."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble. The letter l is
# normalized to i because 1, | and a capital I can each represent either letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВьβΒ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕєεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙılLӏł",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}

# Digits and symbols that replace letters in leetspeak.
LEET_SYMBOLS = "@$!|"
LEET_SUBSTITUTIONS = str.maketrans("01345789" + LEET_SYMBOLS, "oieastbg" + "asii")
LEET_PATTERN = re.compile(f"[0-9{re.escape(LEET_SYMBOLS)}]")


class _CharacterFoldTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code_point: int) -> str:
        folded = ""
        decomposed = unicodedata.normalize(
            "NFKD", HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        ).casefold()
        for char in decomposed:
            if unicodedata.category(char) not in ("Mn", "Me", "Cf"):
                is_word_char = (
                    char.isalnum()
                    or char in LEET_SYMBOLS
                    or unicodedata.category(char) == "Mc"
                )
                folded += HOMOGLYPH_TO_LATIN.get(char, char) if is_word_char else " "
        self[code_point] = folded
        return folded


_FOLD_TABLE = _CharacterFoldTable()


def _decode_leetspeak(word: str) -> str:
    """Convert leetspeak digits and symbols to letters, except in numbers or as punctuation."""
    word = word.rstrip(LEET_SYMBOLS)
    if not any(map(str.isalpha, word)):
        return word.lstrip(LEET_SYMBOLS)
    if word[1:2] in LEET_SYMBOLS:
        word = word.lstrip(LEET_SYMBOLS)
    return word.translate(LEET_SUBSTITUTIONS)


def normalize_words(text: str) -> list[str]:
    """Tokenize text, normalizing case, accents, invisible characters, homoglyphs and leetspeak."""
    folded = text.translate(_FOLD_TABLE)
    if not LEET_PATTERN.search(folded):
        return folded.split()
    decoded = (
        word if word.isalpha() else _decode_leetspeak(word) for word in folded.split()
    )
    return [word for word in decoded if word]
