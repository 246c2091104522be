"""smogwatch: carbon-monoxide risk classification on Spark.

Operators and jobs that turn raw monitor readings (a live message feed and
archived two-monitor text exports) into cleaned hourly tables, 8-hour rolling
means, risk classes, reproducible train/test splits, random-forest models and
evaluation reports. Every job is a DataFrame plan; nothing passes whole
through the Spark driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
