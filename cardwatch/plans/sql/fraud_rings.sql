-- fraud_rings: the result of the job stated in SQL, over the tables registered as views under their names (DuckDB).
WITH RECURSIVE l AS (SELECT card_id, merchant_id FROM keyed_txns WHERE Class = 1 AND card_id IS NOT NULL AND merchant_id IS NOT NULL),
e AS (SELECT DISTINCT a.card_id AS a, b.card_id AS b FROM l a JOIN l b USING (merchant_id)),
reached(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reached r JOIN e ON r.b = e.a),
ring AS (SELECT a AS card_id, min(b) AS ring_id FROM reached GROUP BY a),
s AS (SELECT ring_id, count(DISTINCT card_id) AS ring_cards, count(DISTINCT merchant_id) AS ring_merchants, count(*) AS ring_frauds FROM l JOIN ring USING (card_id) GROUP BY ring_id)
SELECT card_id, ring_id, ring_cards, ring_merchants, ring_frauds FROM ring JOIN s USING (ring_id)
