"""The dairy survey pipeline: configuration, materializing builds and jobs."""
