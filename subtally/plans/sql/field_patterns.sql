-- One row with the patterns of a valid number, instant and local time.
SELECT
    '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number,
    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?' AS instant,
    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?' AS local_time
