-- The times of the two half-yearly loads.
SELECT TIMESTAMP '2025-10-02' AS load_1, TIMESTAMP '2026-04-02' AS load_2
