-- uses: verdicts, stage_rows
SELECT
    stage,
    count(*) FILTER (verdict) AS true_positives,
    count(*) FILTER (NOT verdict) AS false_positives,
    (SELECT count(*) FROM verdicts WHERE verdict) - true_positives AS false_negatives,
    (SELECT count(*) FROM verdicts WHERE NOT verdict) - false_positives AS true_negatives,
    true_positives / nullif(count(verdict), 0) AS match_precision,
    true_positives / nullif((SELECT count(*) FROM verdicts WHERE verdict), 0) AS match_recall
FROM (SELECT unnest(['store', 'city', 'merge', 'amount', 'final']) AS stage)
LEFT JOIN (SELECT DISTINCT stage, order_id, txn_id FROM stage_rows) USING (stage)
LEFT JOIN verdicts USING (order_id, txn_id)
GROUP BY stage
