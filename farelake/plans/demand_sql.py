"""DuckDB reference queries for the ``demand`` jobs."""

from farelake.plans.shared_sql import (
    PASSENGER_SUM,
    SILVER_TRIPS,
    trips_with_max_event_time_sql,
)

BOROUGH_PAIR_DAYS = """
    SELECT pickup_date, pickup_borough, dropoff_borough,
           count(*) AS trips, sum(tip_amount) AS tips, max(trip_minutes) AS longest_minutes
    FROM silver_trips
    GROUP BY ALL"""

SLIDING_WINDOWS = f"""
    WITH windowed AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, pickup_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {SILVER_TRIPS})
    SELECT pickup_zone_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
           count(*) AS trips, {PASSENGER_SUM} AS passengers
    FROM windowed
    GROUP BY ALL"""

PICKUP_SESSIONS = f"""
    WITH spaced AS (
             SELECT *, pickup_time - lag(pickup_time) OVER (PARTITION BY pickup_zone_id ORDER BY pickup_time) AS gap
             FROM {SILVER_TRIPS}),
         numbered AS (
             SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES)
                       OVER (PARTITION BY pickup_zone_id ORDER BY pickup_time) AS session
             FROM spaced)
    SELECT pickup_zone_id, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
           count(*) AS trips, {PASSENGER_SUM} AS passengers
    FROM numbered
    GROUP BY pickup_zone_id, session"""

ZONE_STATUS = f"""
    SELECT pickup_zone_id, count(*) AS trips, last(id ORDER BY pickup_time, id) AS latest_id,
           max(pickup_time) AS latest_pickup, max(commit_version) AS last_version,
           count(*) FILTER (pickup_time < clock) AS out_of_order
    FROM {trips_with_max_event_time_sql("pickup_zone_id")}
    GROUP BY pickup_zone_id"""

WATERMARK_DELAY_IMPACT = f"WITH trips AS {trips_with_max_event_time_sql()} " + " UNION ALL ".join(
    f"""SELECT {delay} AS delay_hours, count(*) AS late_trips, {PASSENGER_SUM} AS late_passengers,
               count(DISTINCT (color, pickup_borough, pickup_zone, date_trunc('hour', pickup_time))) AS gold_rows_hit,
               count(*) / (SELECT greatest(count(*), 1) FROM trips) AS late_share
        FROM trips
        WHERE date_trunc('hour', pickup_time) + INTERVAL {1 + delay} HOURS <= clock"""
    for delay in (1, 6, 24, 72, 168)
)

WEEKLY_TRIPS = f"""
    WITH weeks AS (
        SELECT pickup_zone_id, date_trunc('week', pickup_time)::date AS week_start, count(*) AS trips
        FROM {SILVER_TRIPS}
        GROUP BY ALL)
    SELECT w.*, coalesce(p.trips, 0) AS previous_trips, (w.trips - p.trips) / p.trips AS growth,
           w.trips / sum(w.trips) OVER (PARTITION BY w.week_start) AS city_share
    FROM weeks w
    LEFT JOIN weeks p ON p.pickup_zone_id = w.pickup_zone_id AND p.week_start = w.week_start - 7"""

NET_FLOW = f"""
    WITH ends(zone_id, hour_start, pickup) AS (
        SELECT pickup_zone_id, date_trunc('hour', pickup_time), 1 FROM {SILVER_TRIPS}
        UNION ALL
        SELECT dropoff_zone_id, date_trunc('hour', dropoff_time), 0 FROM {SILVER_TRIPS} WHERE dropoff_time IS NOT NULL)
    SELECT zone_id, hour_start, sum(pickup)::bigint AS pickups, sum(1 - pickup)::bigint AS dropoffs,
           dropoffs - pickups AS net_cabs,
           (sum(net_cabs) OVER (PARTITION BY zone_id, hour_start::date ORDER BY hour_start))::bigint AS day_balance
    FROM ends
    GROUP BY zone_id, hour_start"""

DAILY_PEAKS = f"""
    WITH trips AS (FROM {SILVER_TRIPS} WHERE dropoff_time > pickup_time),
         steps(color, time, step) AS (
             SELECT color, pickup_time, 1 FROM trips UNION ALL SELECT color, dropoff_time, -1 FROM trips),
         moments AS (SELECT *, sum(step) OVER (PARTITION BY color ORDER BY time) AS under_way FROM steps)
    SELECT color, time::date AS pickup_day, max(under_way)::bigint AS peak_trips,
           first(time ORDER BY under_way DESC, time) AS peak_time
    FROM moments
    WHERE step = 1
    GROUP BY ALL"""

DEMAND_SPIKES = f"""
    WITH hours AS (
        SELECT pickup_zone_id, date_trunc('hour', pickup_time) AS hour_start, count(*) AS trips
        FROM {SILVER_TRIPS}
        GROUP BY ALL)
    SELECT h.pickup_zone_id, h.hour_start, h.trips, coalesce(sum(p.trips), 0) / 7 AS usual_trips
    FROM hours h
    LEFT JOIN hours p ON p.pickup_zone_id = h.pickup_zone_id AND hour(p.hour_start) = hour(h.hour_start)
                     AND p.hour_start BETWEEN h.hour_start - INTERVAL 7 DAYS AND h.hour_start - INTERVAL 1 DAY
    GROUP BY 1, 2, 3
    HAVING h.trips >= 5 AND 7 * h.trips > 3 * coalesce(sum(p.trips), 0)"""

NEXT_FARE_WAITS = f"""
    SELECT d.dropoff_zone_id, hour(d.dropoff_time)::int AS hour_of_day, count(*) AS dropoffs,
           count(p.pickup_time) AS followed,
           count(*) FILTER (p.pickup_time <= d.dropoff_time + INTERVAL 600 SECONDS) AS followed_soon,
           list_sort(list((epoch_us(p.pickup_time) - epoch_us(d.dropoff_time)) / 1e6))[(followed + 1) // 2]
               AS median_wait_seconds
    FROM (FROM {SILVER_TRIPS} WHERE dropoff_time >= pickup_time) d
    ASOF LEFT JOIN {SILVER_TRIPS} p ON p.pickup_zone_id = d.dropoff_zone_id AND d.dropoff_time < p.pickup_time
    GROUP BY 1, 2"""

POOLABLE_RIDES = f"""
    WITH rides AS (
        SELECT DISTINCT color, pickup_zone_id, dropoff_zone_id, pickup_time, dropoff_time FROM {SILVER_TRIPS}),
    counted AS (
        SELECT *, (SELECT count(*) - 1 FROM rides other
                   WHERE other.pickup_zone_id = own.pickup_zone_id AND other.dropoff_zone_id = own.dropoff_zone_id
                     AND abs(epoch_us(other.pickup_time) - epoch_us(own.pickup_time)) <= 300000000) AS partners
        FROM rides own)
    SELECT pickup_zone_id, pickup_time::date AS pickup_date, count(*) AS rides,
           count(*) FILTER (partners > 0) AS poolable_rides, max(partners) AS most_partners
    FROM counted
    GROUP BY ALL"""
