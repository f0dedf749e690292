-- uses: clean_support_tickets
SELECT priority, count(*) AS tickets, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM clean_support_tickets
GROUP BY 1
