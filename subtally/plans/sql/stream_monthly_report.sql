FROM {{monthly_report}}
