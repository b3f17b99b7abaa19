SELECT {{time_of_text}} AS weather_time, store_id, region, temperature, precipitation_mm,
    if(trim(weather, ' ') <> '', lower(weather), 'unknown') AS weather,
    CASE WHEN word = 'clear' THEN 'sunny' WHEN word = 'clouds' THEN 'cloudy'
        WHEN word IN ('rain', 'drizzle') THEN 'rainy' WHEN word = 'thunderstorm' THEN 'stormy'
        WHEN word IN ('mist', 'fog', 'haze', 'smoke') THEN 'foggy' ELSE 'unknown' END AS normal_condition
FROM (SELECT *, event_ts AS text, lower(trim(weather_condition, ' ')) AS word FROM weather_events)
WHERE weather_time IS NOT NULL
