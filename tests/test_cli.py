"""End-to-end CLI tests, from ingesting deliveries to querying the warehouse."""

import re
from pathlib import Path

from subtally import cli
from subtally.plans.catalog import QUERIES
from subtally.plans.cross_checks import cross_check_sql
from tests.support import assert_same_rows, collect_dicts, run_sql, values

ORPHANED_FACTS_SQL = """
    SELECT count(*) AS facts, count_if(
        (f.customer_uuid IS NOT NULL AND c.events IS NULL)
        OR p.events IS NULL OR n.events IS NULL OR m.events IS NULL
    ) AS orphans
    FROM event_facts f
    LEFT JOIN customer_dimension c USING (customer_key)
    LEFT JOIN plan_dimension p USING (plan_key)
    LEFT JOIN country_dimension n USING (country_key)
    LEFT JOIN currency_dimension m USING (currency_key)
"""


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_guide_matches_docstrings():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    descriptions = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", guide, re.MULTILINE))
    assert descriptions == {
        name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()
    }


def test_warehouse_supports_named_queries_and_sql(spark, tmp_path, awkward_dir):
    def run_cli(*args):
        cli.execute(spark, cli.parse_arguments([str(arg) for arg in args]))

    def run_and_read_output(name, *args):
        run_cli(*args, "--output", tmp_path / name)
        return spark.read.parquet(str(tmp_path / name))

    warehouse_dir = tmp_path / "warehouse"
    run_cli(
        "run",
        "--input",
        awkward_dir,
        "--landing",
        tmp_path / "landing",
        "--warehouse",
        warehouse_dir,
    )
    run_cli("star", "--warehouse", warehouse_dir)

    expected = run_sql(awkward_dir, cross_check_sql("full_refresh_run"))
    query_df = run_and_read_output(
        "by_name", "query", "monthly_report", "--input", warehouse_dir
    )
    sql_df = run_and_read_output(
        "by_sql", "sql", "SELECT * FROM monthly_report", "--warehouse", warehouse_dir
    )
    assert_same_rows(collect_dicts(query_df), expected)
    assert_same_rows(collect_dicts(sql_df), expected)

    fact_counts_df = run_and_read_output(
        "joined", "sql", ORPHANED_FACTS_SQL, "--warehouse", warehouse_dir
    )
    assert values(fact_counts_df) == [(spark.table("unified_events").count(), 0)]
