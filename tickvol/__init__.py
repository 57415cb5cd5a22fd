"""Order-book volatility features, training and scoring on Apache Spark.

``tickvol.plans`` holds the end-to-end jobs, each a function of
``(spark, data_dir)``; the other packages hold the pieces they are built from:
column expressions (``functions``), scans and sinks (``sources``),
DataFrame-to-DataFrame steps (``operators``), MLlib fits (``ml``) and the
incremental stream (``streaming``).
"""
