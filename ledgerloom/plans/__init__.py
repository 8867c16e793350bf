"""Multi-stage pipelines that can be stopped and resumed."""
