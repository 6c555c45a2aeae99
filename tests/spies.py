"""Test spies for inspecting the intermediate calls a job makes."""


def record_calls(monkeypatch, module, func_name):
    """Patch a module's function with a spy and return a list that records (positional args, result) for each call."""
    original, calls = getattr(module, func_name), []

    def spy(*args, **kwargs):
        calls.append((args, result := original(*args, **kwargs)))
        return result

    monkeypatch.setattr(module, func_name, spy)
    return calls
