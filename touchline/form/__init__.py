"""Recent team and player form, and upcoming schedule strength."""
