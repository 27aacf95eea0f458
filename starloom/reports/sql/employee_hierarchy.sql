WITH RECURSIVE chains AS (
    SELECT employee_id, employee_id AS ancestor_id, manager, [employee_id] AS path
    FROM all_employees
    UNION ALL
    SELECT c.employee_id, e.employee_id, e.manager, list_append(path, e.employee_id)
    FROM chains c JOIN all_employees e ON e.employee_id = c.manager
    WHERE NOT list_contains(path, e.employee_id)
)
SELECT c.employee_id, ancestor_id, (len(path) - 1)::INT AS distance, e.employee_id IS NULL AS is_top
FROM chains c LEFT JOIN all_employees e ON e.employee_id = c.manager
