-- The latest change of each library record.
SELECT * FROM library_changes
QUALIFY 1 = row_number() OVER (PARTITION BY record_id ORDER BY cdc_timestamp DESC, history_id DESC)
