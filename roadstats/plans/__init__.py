"""The questions asked of a crash export, built from the operators: the
eight analyses and their variants, single-operator queries, profiles,
validation, estimates, the risk model, the report, and one ``(spark,
data_dir)`` job per query in :mod:`roadstats.plans.jobs`."""
