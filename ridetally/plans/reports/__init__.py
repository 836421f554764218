"""The six standard reports: rides by hour, weather, weekday, holiday, season and month."""
