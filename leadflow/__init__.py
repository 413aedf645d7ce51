"""leadflow: customer-record verification pipelines as Spark DataFrame jobs.

Stage raw lead files, load de-duplicated customers, installations, phones and
addresses incrementally, claim verification batches, apply the lookup robot's
answers and build the daily, per-file and coverage reports, with data-quality
checks, all as lazy DataFrame plans that Catalyst optimises.
"""
