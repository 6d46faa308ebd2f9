"""A music service's song catalog and activity log as a star schema, and the jobs built around it."""
