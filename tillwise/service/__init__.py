"""Web service inputs: posted sales batches and prediction requests."""
