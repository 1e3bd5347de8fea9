"""The taxi-trip jobs: layers, KPIs, analyses, resends, profiles and models."""
