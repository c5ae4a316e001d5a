"""The referral program: referral relationships, rewards and abuse detection."""
