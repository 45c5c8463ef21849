-- uses: mart_rule_conversion
SELECT rule_code, sent_users, clicked_users FROM mart_rule_conversion
