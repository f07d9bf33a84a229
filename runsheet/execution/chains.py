"""Function chains and workflows, executed sequentially as a state machine."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from runsheet.execution.worker import Payload, UserFunction, Worker, described

# Maps the index, request and output of the completed stage to the index of the next stage.
TransitionRule = Callable[[int, Payload, Payload], int | None]

STEP_SCHEMA = "step int, stage int, request map<string,string>"


def next_in_order(stage: int, request: Payload, output: Payload) -> int:
    """Advance to the next stage in sequence (the default transition rule)."""
    return stage + 1


@dataclass(frozen=True)
class Stage:
    """A function with its payload and output-forwarding settings for one execution."""

    function: UserFunction
    payload: Payload
    pass_payloads: bool | None
    transitions: Mapping[str, str | None] | None

    def request(self, previous_output: Payload) -> Payload:
        """Build the request from the payload, merged over `previous_output` if `pass_payloads`.

        When merging, output values renamed by `transitions` take the highest precedence. If two
        source keys map to the same target key, the source key that sorts last wins.
        """
        if not self.pass_payloads:
            return self.payload
        key_mappings = sorted((self.transitions or {}).items())
        renamed = {
            new: previous_output[old]
            for old, new in key_mappings
            if old in previous_output and new is not None
        }
        return previous_output | self.payload | renamed


@dataclass(frozen=True)
class Chain:
    """A sequence of functions sharing one payload and `Stage` settings. Stops on the first error.

    Execution starts at the first of `stages`. After each call, `rule` can advance, skip, repeat or
    go back. The chain ends when the rule returns None or an out-of-range index.
    """

    stages: Sequence[UserFunction]
    rule: TransitionRule = next_in_order
    transitions: Mapping[str, str] = field(default_factory=dict)
    pass_payloads: bool = True

    def calls(self, worker: Worker, payload: Payload | None) -> Iterator[dict]:
        """Run the chain once, yielding the `STEP_SCHEMA` fields and profile of each call."""
        stage_args = (payload or {}, self.pass_payloads, self.transitions)
        for call in _run_stages(
            worker,
            [Stage(function, *stage_args) for function in self.stages],
            self.rule,
        ):
            yield call
            if call["error"]:
                return


@dataclass(frozen=True)
class Workflow:
    """A sequence of stages, each with its own payload, settings and function name.

    `functions` is either a mapping from name to function or a single function used for all stages.
    A failed stage produces empty output, and execution continues according to `rule`.
    """

    functions: Mapping[str, UserFunction] | UserFunction
    rule: TransitionRule = next_in_order

    def calls(self, worker: Worker, stage_configs: list[dict]) -> Iterator[dict]:
        """Run the workflow once, yielding the `STEP_SCHEMA` fields and profile of each call."""
        return _run_stages(
            worker, [self._stage(**settings) for settings in stage_configs], self.rule
        )

    def _stage(self, function_name: str, **settings) -> Stage:
        if isinstance(self.functions, Mapping):
            return Stage(
                lambda request: self.functions[function_name](request), **settings
            )
        return Stage(self.functions, **settings)


def _run_stages(
    worker: Worker, stages: Sequence[Stage], rule: TransitionRule
) -> Iterator[dict]:
    step, stage_index, output = 0, 0, {}
    while stage_index in range(len(stages)):
        request = stages[stage_index].request(output)
        call = worker.call(stages[stage_index].function, dict(request))
        call |= {"step": step, "stage": stage_index, "request": request}
        output = call["attributes"] or {}
        try:
            next_stage = rule(stage_index, dict(request), dict(output))
            stage_index = None if next_stage is None else int(next_stage)
        except Exception as exc:
            stage_index, call["error"] = (
                None,
                call["error"] or f"Transition failed: {described(exc)}",
            )
        step += 1
        yield call
