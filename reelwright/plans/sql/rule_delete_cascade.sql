SELECT rule_id, rule_code, coalesce(NOT is_enabled, false) AS deleted,
       CASE WHEN deleted THEN coalesce(len(runs), 0) ELSE 0 END AS runs_deleted,
       CASE WHEN deleted THEN coalesce(dispatches, 0) ELSE 0 END AS dispatches_deleted,
       coalesce(dispatches, 0) - dispatches_deleted AS dispatches_left
FROM alert_rules FULL JOIN (SELECT rule_id, count(*) AS dispatches FROM dispatch_history GROUP BY ALL) USING (rule_id)
