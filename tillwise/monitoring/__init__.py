"""Production model monitoring: drift detection, health checks, shadow testing, retraining history and the registry."""
