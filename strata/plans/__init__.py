"""Complete jobs. Each public job takes ``(spark, table_root)`` and returns a
DataFrame; those that produce files write them below a fresh folder of the
shared work folder (see :mod:`strata.session`) and return what they wrote,
read back. Reusable steps take DataFrames and explicit paths."""
