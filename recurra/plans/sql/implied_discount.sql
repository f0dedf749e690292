-- uses: clean_subscriptions
SELECT subscription_id, plan_tier, mrr_amount, list_price::DECIMAL(18, 2) AS list_price,
    CASE WHEN list_price > 0 AND mrr_amount IS NOT NULL THEN
        (2000 * greatest(100 * (list_price - mrr_amount), 0)::HUGEINT + (100 * list_price)::HUGEINT)
            // (200 * list_price)::HUGEINT / 10
    END AS discount_pct
FROM clean_subscriptions LEFT JOIN plan_prices USING (plan_tier)
