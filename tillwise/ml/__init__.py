"""Feature engineering, training, evaluation and scoring for the demand and store sales models, using ``pyspark.ml``."""
