"""The bronze, silver and gold models, and the job that builds them in dependency order."""
