"""Model pipelines: feature assembly and scaling, the fraud classifier and the demand forecaster."""
