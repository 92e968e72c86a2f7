WITH due AS (
    SELECT institution_code, settlement_window, status, amount, CAST(settled_at AS DATE) AS settled_on,
           CAST(p.created_at AS DATE) + CAST(right(settlement_window, 1) AS INTEGER) AS due_on
    FROM institutions LEFT JOIN payments p ON source_institution = institution_code
    WHERE settlement_window IN ('D+0', 'D+1', 'D+2')
), judged AS (
    SELECT *, status = 'pending' AND due_on < CAST((SELECT max(created_at) FROM payments) AS DATE) AS overdue FROM due
)
SELECT institution_code, settlement_window,
       count(*) FILTER (status = 'settled' AND settled_on <= due_on) AS on_time_count,
       count(*) FILTER (status = 'settled' AND settled_on > due_on) AS late_count,
       100 * late_count / nullif(on_time_count + late_count, 0) AS late_pct,
       count(*) FILTER (overdue) AS overdue_count,
       coalesce(sum(amount) FILTER (overdue), 0) AS overdue_amount
FROM judged
GROUP BY institution_code, settlement_window
