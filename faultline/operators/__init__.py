"""DataFrame-to-DataFrame operators over git history."""
