-- The region that each of the CSV platform's abbreviations stands for.
FROM (
    VALUES
        ('AEST', 'Australia/Sydney'),
        ('GMT', 'UTC'),
        ('EST', 'America/New_York'),
        ('CET', 'Europe/Berlin'),
        ('PST', 'America/Los_Angeles'),
        ('CST', 'America/Chicago'),
        ('JST', 'Asia/Tokyo')
) AS zones (tz, region)
