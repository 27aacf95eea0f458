WITH RECURSIVE own AS (
    SELECT employee_id, manager, coalesce(sum(totalamount), 0) AS amount
    FROM all_employees e LEFT JOIN sales USING (employee_id)
    WHERE e.sourcesystemkey = 'NWD'
    GROUP BY ALL
),
teams AS (
    SELECT employee_id AS head, employee_id AS member, amount FROM own
    UNION
    SELECT head, employee_id, own.amount FROM teams JOIN own ON manager = member
)
SELECT head AS employee_id, count(*) AS team_size, sum(amount) FILTER (member = head) AS own_amount,
       sum(amount) AS team_amount
FROM teams
GROUP BY head
