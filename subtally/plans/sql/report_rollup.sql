SELECT
    report_month, platform, subscription_type, country,
    grouping(platform) = 1 AS all_platforms,
    grouping(subscription_type) = 1 AS all_tiers,
    grouping(country) = 1 AS all_countries,
    sum(acquisitions)::BIGINT AS acquisitions,
    sum(renewals)::BIGINT AS renewals,
    sum(cancellations)::BIGINT AS cancellations,
    sum(mrr_eur::DECIMAL(24, 2))::DOUBLE AS mrr_eur
FROM {{monthly_report}}
GROUP BY report_month, CUBE (platform, subscription_type, country)
