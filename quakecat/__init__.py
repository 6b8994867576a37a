"""quakecat: a Spark-native seismic event catalog.

Loads GeoJSON earthquake features (archived or straight from logged feed responses), profiles and
cleans them into one typed 33-column catalog, and answers the catalog questions and dashboard
datasets as lazy DataFrames that Catalyst plans and Spark runs at cluster scale.
"""

__all__ = ["schema"]
