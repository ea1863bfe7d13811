-- uses: request_tiers, latest_requests, paired_adjustments
-- Prices on integer units of 1/10000, so the one rounding (half away from zero) is exact.
WITH j AS (
  SELECT t.request_id, COALESCE(t.is_blackout, false) AS blackout,
         COALESCE(t.allow_bot_discount, false) AND NOT COALESCE(t.is_blackout, false) AND q.discount_pct IS NOT NULL AS disc,
         (q.fnb_base * 10000)::HUGEINT AS fb, (q.hall_base * 10000)::HUGEINT AS hb, (q.discount_pct * 10000)::HUGEINT AS du,
         a.fnb_adjust_type AS ft, (a.fnb_adjust_value * 10000)::HUGEINT AS fv,
         a.hall_adjust_type AS ht, (a.hall_adjust_value * 10000)::HUGEINT AS hv
  FROM request_tiers t JOIN latest_requests q ON q.request_id = t.request_id
  LEFT JOIN paired_adjustments a ON a.hotel_id = t.hotel_id AND a.event_date = t.event_date
), n AS (
  -- Numerators in units of 10^-16 (base x adjust factor x discount factor), each factor scaled by 10^6.
  SELECT request_id, blackout, disc,
         CASE WHEN ft = 'PCT' AND fv IS NOT NULL THEN fb * (1000000 + fv) WHEN ft = 'ABS' AND fv IS NOT NULL THEN (fb + fv) * 1000000 ELSE fb * 1000000 END
           * CASE WHEN disc THEN 1000000 - du ELSE 1000000 END AS fn,
         CASE WHEN ht = 'PCT' AND hv IS NOT NULL THEN hb * (1000000 + hv) WHEN ht = 'ABS' AND hv IS NOT NULL THEN (hb + hv) * 1000000 ELSE hb * 1000000 END
           * CASE WHEN disc THEN 1000000 - du ELSE 1000000 END AS hn
  FROM j
), r AS (
  SELECT request_id, blackout, disc,
         sign(fn) * ((abs(fn) + 500000000000) // 1000000000000) AS fq, sign(hn) * ((abs(hn) + 500000000000) // 1000000000000) AS hq
  FROM n
)
SELECT request_id, NOT blackout AS bookable, (fq::DECIMAL(38, 0) / 10000)::DECIMAL(18, 4) AS fnb_quote,
       (hq::DECIMAL(38, 0) / 10000)::DECIMAL(18, 4) AS hall_quote, disc AS discount_applied,
       ((fq + hq)::DECIMAL(38, 0) / 10000)::DECIMAL(18, 4) AS total_quote
FROM r
