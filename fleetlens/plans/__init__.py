"""Named jobs of the turbine pipeline, each a function of (spark, data_dir)."""
