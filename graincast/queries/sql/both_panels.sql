-- The main and the baseline panel, told apart by profile.
SELECT 'script' AS profile, * FROM build_panel
UNION ALL
SELECT 'starter' AS profile, * FROM build_panel_starter
