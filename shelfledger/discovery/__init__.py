"""Price file discovery based on pages fetched from the chains' sites."""
