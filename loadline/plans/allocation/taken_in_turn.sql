-- Plays the enclosing statement's turns (plan, lap, roster_seq, driver_id, capacity, districts)
-- against its slots (plan, district, slot, ...), one district of one turn at a time.
WITH RECURSIVE stocks AS MATERIALIZED (
    SELECT plan, district, count(*) AS stock, row_number() OVER (PARTITION BY plan) AS pool,
           count(*) OVER (PARTITION BY plan) AS pools
    FROM slots GROUP BY plan, district
), visits AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY plan ORDER BY lap, roster_seq, pref) AS visit,
           pref = min(pref) OVER (PARTITION BY plan, lap, roster_seq) AS opens_turn
    FROM (SELECT * EXCLUDE (districts), generate_subscripts(districts, 1)::INT AS pref,
                 unnest(districts) AS district FROM turns)
    JOIN stocks USING (plan, district)
), played AS (
    SELECT DISTINCT plan, 0::BIGINT AS visit, 0::BIGINT AS room, 0::BIGINT AS taken,
           repeat([0::BIGINT], pools) AS gone
    FROM stocks
    UNION ALL
    SELECT plan, visit, wanted - share, share,
           list_transform(gone, lambda parcels, place: parcels + if(place = pool, share, 0))
    FROM (SELECT v.plan, v.visit, pool, gone, if(opens_turn, capacity, room) AS wanted,
                 least(wanted, stock - gone[pool]) AS share
          FROM played p JOIN visits v ON v.plan = p.plan AND v.visit = p.visit + 1)
)
SELECT * FROM slots
JOIN (SELECT plan, district, unnest(generate_series(gone[pool] - taken + 1, gone[pool])) AS slot,
             lap, roster_seq, driver_id, capacity, pref
      FROM played JOIN visits USING (plan, visit)) USING (plan, district, slot)
