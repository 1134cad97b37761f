-- Valid campaigns rows before one row per key is kept (shared fragment).
SELECT * FROM (
    SELECT
      campaign_id, utm_campaign, channel,
      CASE WHEN regexp_matches(trim(monthly_cost), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             OR regexp_matches(trim(monthly_cost), '(?i)^[+-]?(nan|inf|infinity)$')
        THEN TRY_CAST(trim(monthly_cost) AS DOUBLE) END AS monthly_cost,
      CASE WHEN regexp_matches(trim(start_dt), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$')
        THEN TRY_CAST(printf('%s-%02d-%02d',
               regexp_extract(trim(start_dt), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1),
               TRY_CAST(regexp_extract(trim(start_dt), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INTEGER),
               TRY_CAST(regexp_extract(trim(start_dt), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INTEGER)) AS DATE)
      END AS start_dt,
      CASE WHEN regexp_matches(trim(end_dt), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$')
        THEN TRY_CAST(printf('%s-%02d-%02d',
               regexp_extract(trim(end_dt), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1),
               TRY_CAST(regexp_extract(trim(end_dt), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INTEGER),
               TRY_CAST(regexp_extract(trim(end_dt), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INTEGER)) AS DATE)
      END AS end_dt,
      created_at
    FROM (
      SELECT nullif(campaign_id, '') AS campaign_id, nullif(utm_campaign, '') AS utm_campaign,
             nullif(channel, '') AS channel, nullif(monthly_cost, '') AS monthly_cost,
             nullif(start_dt, '') AS start_dt, nullif(end_dt, '') AS end_dt, nullif(created_at, '') AS created_at
      FROM ad_campaigns
    ) AS raw
) AS typed
WHERE utm_campaign IS NOT NULL AND trim(utm_campaign) <> ''
    AND channel IS NOT NULL AND trim(channel) <> ''
    AND monthly_cost BETWEEN 0 AND 100000 AND NOT isnan(monthly_cost)
