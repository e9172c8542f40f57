"""martkit: a Spark-native data-mart toolkit.

It turns raw movie, catalogue, product, rental, app-store and lodging tables into
typed, deduplicated and referentially clean mart tables, publishes reports as
views, nests tables into documents, answers fixed-length graph patterns and keeps
streamed collections current.  Every job is a DataFrame plan that Catalyst
optimises and Spark executes in parallel; nothing is pulled through the driver.
"""

__version__ = "0.1.0"
