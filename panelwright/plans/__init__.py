"""Whole jobs over a source folder, each ``(spark, source_dir) -> DataFrame``:
panel building (``panel_jobs``), modelling (``model_jobs``), the stored model,
the panel upsert, and reference SQL stating what the jobs return."""
