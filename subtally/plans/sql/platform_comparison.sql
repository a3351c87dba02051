WITH report AS (
    SELECT *, platform = 'apfel' AS is_a, coalesce(mrr_eur, 0)::DECIMAL(24, 2) AS mrr
    FROM {{monthly_report}}
)
SELECT
    report_month,
    country,
    sum(if(is_a, acquisitions, 0))::BIGINT AS a_acquisitions,
    sum(if(is_a, cancellations, 0))::BIGINT AS a_cancellations,
    sum(if(is_a, mrr, 0))::DOUBLE AS a_mrr_eur,
    sum(if(is_a, 0, acquisitions))::BIGINT AS b_acquisitions,
    sum(if(is_a, 0, cancellations))::BIGINT AS b_cancellations,
    sum(if(is_a, 0, mrr))::DOUBLE AS b_mrr_eur,
    a_mrr_eur / nullif(sum(mrr), 0) AS a_share
FROM report
GROUP BY 1, 2
