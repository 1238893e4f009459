"""pledgeflow: crowdfunding-campaign analytics on Spark.

Composable DataFrame operators and jobs that take messy campaign exports and story
pages through word counts, profiling, repair, feature extraction and a tuned
logistic-regression classifier. Every operator takes and returns DataFrames and
names its columns through parameters; only the jobs in ``pledgeflow.plans`` know
the campaign tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
