SELECT * EXCLUDE (audience, msg_template), msg_template.code AS template_code FROM notify_tasks
