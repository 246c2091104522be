"""DataFrame -> DataFrame operators shared by the jobs in ``smogwatch.plans``."""
