-- Cost entries that did not arrive late, as typed amounts.
SELECT
    portal_run_id,
    if(entered_at > load_1, load_2, load_1) AS load_datetime,
    try_cast(
        regexp_extract(COLUMNS('_cost$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
        AS DECIMAL(10, 2)
    ),
    comment_text,
    ica_project
FROM (
    SELECT portal_run_id, landed_at, e.*
    FROM (SELECT *, unnest(cost_entries) AS e FROM workflow_runs)
    WHERE e IS NOT NULL
)
JOIN loads ON entered_at > load_1 OR landed_at <= load_1
