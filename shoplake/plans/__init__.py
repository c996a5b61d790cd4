"""Jobs and models: loads, staging models, marts, checks, run log and analytics."""
