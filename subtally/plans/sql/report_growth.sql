WITH markets AS (
    SELECT
        report_month, platform, country,
        sum(acquisitions - cancellations)::BIGINT AS net_additions,
        coalesce(sum(mrr_eur::DECIMAL(24, 2)), 0)::DOUBLE AS mrr_eur
    FROM {{monthly_report}}
    WHERE report_month IS NOT NULL
    GROUP BY 1, 2, 3
),
pairs AS (
    SELECT
        this.*,
        earlier.mrr_eur AS earlier_mrr,
        date_diff('month', earlier.report_month, this.report_month) AS months_back
    FROM markets AS this
    JOIN markets AS earlier USING (platform, country)
    WHERE months_back >= 0
)
SELECT
    report_month, platform, country, net_additions, mrr_eur,
    mrr_eur / nullif(max(earlier_mrr) FILTER (months_back = 1), 0) AS month_ratio,
    mrr_eur / nullif(max(earlier_mrr) FILTER (months_back = 12), 0) AS year_ratio,
    (sum(earlier_mrr::DECIMAL(24, 2)) FILTER (months_back < month(report_month)))::DOUBLE
        AS ytd_mrr_eur
FROM pairs
GROUP BY 1, 2, 3, 4, 5
