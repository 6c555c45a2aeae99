_ea + greatest(-0.95, least(0.95, (_u - _ay * cos(_ea) + _ax * sin(_ea) - _ea) / (1 - _ax * cos(_ea) - _ay * sin(_ea))))
