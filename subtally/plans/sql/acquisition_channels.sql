WITH first_starts AS (
    SELECT DISTINCT ON (platform, customer_uuid)
        platform, customer_uuid, if(platform = 'apfel', affiliate_id, campaign_src) AS channel
    FROM {{lifecycle_events}}
    LEFT JOIN {{kept_b_rows}} ON event_id IS NOT DISTINCT FROM id
    WHERE event_type = 'SUBSCRIPTION_STARTED'
    ORDER BY event_no
),
totals AS (
    SELECT
        platform,
        channel,
        count(*) AS accounts,
        count(*) FILTER (renewals > 0) AS renewed_accounts,
        sum(revenue_eur::DECIMAL(24, 2))::DOUBLE AS revenue_eur
    FROM {{customer_revenue}}
    JOIN first_starts USING (platform, customer_uuid)
    GROUP BY 1, 2
)
SELECT *, revenue_eur / accounts AS revenue_per_account FROM totals
