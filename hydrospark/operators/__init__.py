"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Input DataFrames follow these naming conventions:

``sheets``
    raw sample sheet rows with every cell as a string.
``samples``
    parsed sample sheet rows, from `cleaning.parse_samples`.
``readings``
    parsed gauge readings, from `cleaning.parse_readings`.
``daily``
    one row per station and day with readings, from `rainfall.compute_daily_totals`.
``fact``
    samples joined with that day's rainfall, from `sample_rain.join_rain_context`.

Where an operator takes ``keys``, they are the columns that identify one series, by default the
site or the station.
"""
