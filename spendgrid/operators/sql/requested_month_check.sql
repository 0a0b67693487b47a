SELECT m AS requested_month, m IN (SELECT billing_month FROM loaded WHERE billing_month IS NOT NULL) AS present
FROM (VALUES ('2024-12'), ('2025-01'), ('2025-13'), ('2026-01'), ('2023-01')) AS t(m)
