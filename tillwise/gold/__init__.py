"""Gold tables that dashboards query instead of the fact table, and the metrics derived from them."""
