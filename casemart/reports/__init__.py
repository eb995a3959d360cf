"""Dashboard, time series and geospatial reports over the star schema."""
