"""Statistical estimators and machine learning models built on the Silver and Gold tables."""
