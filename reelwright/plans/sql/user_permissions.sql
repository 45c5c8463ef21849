SELECT user_id, coalesce(list_sort(list_distinct(role_names)), []) AS role_list,
       coalesce(is_superuser, false) OR list_contains(role_list, 'admin') AS has_full_access
FROM accounts
