"""Graph analytics for inventors and owners, computed on memberships instead of member pairs."""
