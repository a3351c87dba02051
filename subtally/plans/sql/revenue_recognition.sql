WITH shares AS (
    SELECT *, unnest(range(months)) AS elapsed
    FROM (SELECT *, if(renewal_period = 'yearly', 12, 1) AS months FROM {{payment_facts}})
    WHERE report_month IS NOT NULL AND amount_eur IS NOT NULL
)
SELECT
    platform,
    report_month + to_months(elapsed::INT) AS report_month,
    sum(if(elapsed = 0, amount_eur, 0)) AS billed_eur,
    sum(amount_eur / months) AS recognised_eur,
    sum(amount_eur / months * (months - 1 - elapsed)) AS deferred_eur
FROM shares
GROUP BY 1, 2
