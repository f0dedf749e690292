-- uses: failure_days
SELECT DISTINCT customer_id FROM failure_days WHERE failed_on >= DATE '2025-10-02'
