-- uses: mart_rule_conversion
SELECT rule_code, 'sent' AS stage, sent_users AS users FROM mart_rule_conversion
UNION ALL
SELECT rule_code, 'clicked', clicked_users FROM mart_rule_conversion
