"""tillpoint: retail analytics and daily sales forecasting on Spark DataFrames.

Every operator takes Spark DataFrames (and plain parameters) and returns a
lazy Spark DataFrame, so one call runs over all storefronts, categories or
customers in parallel and Catalyst plans the whole job.
"""

__version__ = "0.1.0"
