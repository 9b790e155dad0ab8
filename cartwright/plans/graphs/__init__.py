"""Graph jobs over shared devices, referrals, the category tree and product views."""
