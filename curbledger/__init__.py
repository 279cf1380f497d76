"""Load, clean, publish and analyse municipal service requests on Apache Spark."""
