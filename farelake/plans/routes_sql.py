"""DuckDB reference queries for the ``routes`` jobs, including exact baselines for the approximate ones."""

from farelake.plans.shared_sql import SILVER_TRIPS

_ROUTE_KEY = "pickup_zone_id, dropoff_zone_id"

ROUTE_TRIPS = f"SELECT {_ROUTE_KEY}, count(*) AS trips FROM silver_trips GROUP BY ALL"

ROUTE_MATRIX = f"""
    WITH routes AS (
        SELECT {_ROUTE_KEY}, count(*) AS trips, coalesce(sum(total_amount), 0) AS amount,
               list(trip_minutes ORDER BY trip_minutes) FILTER (isfinite(trip_minutes) AND trip_minutes > 0) AS minutes
        FROM silver_trips
        GROUP BY ALL)
    SELECT r.pickup_zone_id, r.dropoff_zone_id, r.trips, coalesce(back.trips, 0) AS return_trips, r.amount,
           coalesce(len(r.minutes), 0) AS timed_trips, r.minutes[(len(r.minutes) + 1) // 2] AS median_minutes,
           r.minutes[(9 * len(r.minutes) + 9) // 10] AS p90_minutes
    FROM routes r
    LEFT JOIN routes back ON back.pickup_zone_id = r.dropoff_zone_id AND back.dropoff_zone_id = r.pickup_zone_id"""

ROUTE_MEDIAN_DURATIONS = f"""
    SELECT {_ROUTE_KEY}, median_minutes
    FROM ({ROUTE_MATRIX})
    WHERE pickup_zone_id != dropoff_zone_id AND timed_trips > 0"""

FARE_OUTLIERS = f"""
    WITH charged AS (FROM silver_trips WHERE isfinite(total_amount) AND total_amount > 0),
         medians AS (
             SELECT {_ROUTE_KEY}, count(*) AS route_trips,
                    list(total_amount ORDER BY total_amount)[(count(*) + 1) // 2] AS route_median
             FROM charged
             GROUP BY {_ROUTE_KEY})
    SELECT id, {_ROUTE_KEY}, total_amount, route_median, route_trips
    FROM charged JOIN medians USING ({_ROUTE_KEY})
    WHERE total_amount > 2 * route_median"""

EXACT_ROLLING_DISTINCT_ROUTES = f"""
    SELECT day.color, day.pickup_date, count(*) AS window_trips, count(DISTINCT ({_ROUTE_KEY})) AS distinct_routes
    FROM (SELECT DISTINCT color, pickup_date FROM silver_trips) day
    JOIN silver_trips trip ON trip.color = day.color AND day.pickup_date - trip.pickup_date BETWEEN 0 AND 6
    GROUP BY ALL"""

SORTED_AMOUNTS = f"""
    SELECT pickup_borough, hour(pickup_time) AS hour_of_day, list(total_amount ORDER BY total_amount) AS amounts
    FROM {SILVER_TRIPS}
    WHERE isfinite(total_amount)
    GROUP BY ALL"""

CATCHMENTS = f"""
    WITH RECURSIVE
        nodes(zone_id) AS (SELECT pickup_zone_id FROM silver_trips UNION SELECT dropoff_zone_id FROM silver_trips),
        links(zone_id, main_destination) AS (
            SELECT pickup_zone_id, first(dropoff_zone_id ORDER BY trips DESC, dropoff_zone_id)
            FROM ({ROUTE_TRIPS})
            WHERE pickup_zone_id != dropoff_zone_id
            GROUP BY ALL),
        both_ways(a, b) AS (FROM links UNION SELECT main_destination, zone_id FROM links),
        reach(zone_id, reached) AS (
            SELECT zone_id, zone_id FROM nodes UNION SELECT zone_id, b FROM reach JOIN both_ways ON a = reached)
    SELECT zone_id, main_destination, min(reached) AS catchment_id, count(*) AS catchment_zones
    FROM reach LEFT JOIN links USING (zone_id)
    GROUP BY ALL"""
