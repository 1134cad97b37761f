SELECT f.dt,
  f.sessions_purchase <= f.sessions_begin_checkout AS purchase_le_checkout,
  f.sessions_begin_checkout <= f.sessions_total AS checkout_le_total,
  coalesce(r.ok, true) AS revenue_nonnegative,
  f.sessions_purchase <= f.sessions_begin_checkout AND f.sessions_begin_checkout <= f.sessions_total AND coalesce(r.ok, true) AS all_ok
FROM funnel_daily AS f
LEFT JOIN (SELECT dt, bool_and(revenue_total >= 0) AS ok FROM event_rank GROUP BY dt) AS r ON f.dt = r.dt
